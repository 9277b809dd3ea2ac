-- Distinct coin-symbol pairs with first and last capture.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
r as (
    select *, row_number() over (partition by coin_id, symbol
                                 order by "timestamp", batch_id, ingest_seq, landed_at) as rn
    from processed where coin_id is not null
)
select coin_id, symbol, min("timestamp") as first_seen, max("timestamp") as last_seen,
       max(case when rn = 1 then batch_id end) as first_batch_id,
       max(case when rn = 1 then ingest_seq end) as first_seq, count(*) as rows
from r group by coin_id, symbol
