-- First and last appearance of each coin in the raw zone.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
)
select coin_id, min("timestamp") as first_seen, max("timestamp") as last_seen,
       min(snapshot_date) as first_day, max(snapshot_date) as last_day,
       count(distinct batch_id) as runs, count(distinct snapshot_date) as days
from processed where coin_id is not null group by coin_id
