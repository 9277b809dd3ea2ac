-- Logical days whose coins were captured at several ingestion times.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
p as (select * from processed where coin_id is not null),
a as (
    select snapshot_date,
           count(distinct case when feed = 'markets' then "timestamp" end) as market_runs,
           count(distinct coin_id) as coins
    from p group by snapshot_date
),
c as (
    select snapshot_date, count(*) filter (where n >= 2) as multi_capture_coins,
           max(n) as max_captures
    from (select snapshot_date, coin_id, count(distinct "timestamp") as n from p group by 1, 2)
    group by snapshot_date
)
select a.snapshot_date, market_runs, coins, multi_capture_coins, max_captures
from a join c on a.snapshot_date = c.snapshot_date
