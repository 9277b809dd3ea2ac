-- Streaks of consecutive logical days per coin.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
d as (select distinct coin_id, snapshot_date from processed where coin_id is not null),
g as (
    select coin_id, snapshot_date,
           date_diff('day', date '1970-01-01', snapshot_date)
             - row_number() over (partition by coin_id order by snapshot_date) as grp
    from d
)
select coin_id, min(snapshot_date) as streak_start, max(snapshot_date) as streak_end,
       cast(count(*) as integer) as days
from g group by coin_id, grp
