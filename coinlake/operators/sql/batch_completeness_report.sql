-- Profile of every extract run.
with b as (
    select batch_id, feed, "timestamp", snapshot_date, ingest_seq, id,
           case when isnan(current_price) then null else current_price end as price
    from raw_quotes
),
per_run as (
    select batch_id, min(feed) as feed, min("timestamp") as "timestamp",
           cast(min(snapshot_date) as date) as snapshot_date, count(*) as rows,
           count(distinct ingest_seq) as records, count(distinct id) as distinct_coins,
           count(distinct case when price is null then ingest_seq end) as null_prices
    from b group by batch_id
),
rep as (
    select batch_id, count(*) filter (where n >= 2) as repeated_coins
    from (select batch_id, id, count(distinct ingest_seq) as n from b where id is not null group by 1, 2)
    group by batch_id
)
select p.batch_id, feed, "timestamp", snapshot_date, rows, records, distinct_coins,
       coalesce(repeated_coins, 0) as repeated_coins, null_prices,
       (distinct_coins < 10 and feed = 'markets') as below_min
from per_run p left join rep r on p.batch_id = r.batch_id
