-- Daily peg report for coins with at least 90% of at least 10 priced captures within 2% of $1.
with processed as (
    select batch_id, ingest_seq, id as coin_id,
           case when isnan(current_price) then null else current_price end as price,
           "timestamp", cast(snapshot_date as date) as snapshot_date, landed_at
    from raw_quotes
),
deduped as (
    select * from (select *, row_number() over (partition by coin_id, "timestamp"
                                                order by batch_id, ingest_seq, landed_at) as rn
                   from processed where coin_id is not null and "timestamp" is not null)
    where rn = 1 and price is not null
),
pegged as (
    select coin_id from deduped group by coin_id
    having count(*) >= 10 and count(*) filter (where abs(price - 1.0) <= 0.02) >= 0.9 * count(*)
)
select coin_id, snapshot_date, count(*) as captures, min(price) as min_price, max(price) as max_price,
       max(abs(price - 1.0)) as max_deviation,
       count(*) filter (where abs(price - 1.0) > 0.005) as off_peg_captures
from deduped where coin_id in (select coin_id from pegged)
group by coin_id, snapshot_date
