-- Both marts must have rows for 2023-11-15.
with facts as (
    select coin_id,
           case when isnan(price) then null else price end as price,
           case when isnan(volume) then null else volume end as volume,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           "timestamp", snapshot_date
    from price_facts
),
coin_mart as (
    select coin_id, snapshot_date, avg(price) as avg_price, max(price) as max_price,
           min(price) as min_price, avg(volume) as avg_volume, avg(market_cap) as avg_market_cap,
           count(*) as observations
    from facts group by coin_id, snapshot_date
),
market_mart as (
    select snapshot_date, count(distinct coin_id) as total_coins, avg(price) as avg_price_all_coins,
           sum(volume) as total_volume, sum(market_cap) as total_market_cap
    from facts group by snapshot_date
)
select 1 as rule_order, 'coin_mart_rows' as rule, count(*) as observed, count(*) > 0 as passed
from coin_mart where snapshot_date = date '2023-11-15'
union all
select 2, 'market_mart_rows', count(*), count(*) > 0 from market_mart where snapshot_date = date '2023-11-15'
