-- Runs of missing logical days between a coin's appearances.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
d as (select distinct coin_id, snapshot_date from processed where coin_id is not null),
n as (select coin_id, snapshot_date, lead(snapshot_date) over (partition by coin_id order by snapshot_date) as nx from d)
select coin_id, cast(snapshot_date + 1 as date) as gap_start, cast(nx - 1 as date) as gap_end,
       cast(date_diff('day', snapshot_date, nx) - 1 as integer) as missing_days
from n where date_diff('day', snapshot_date, nx) > 1
