-- Change in total volume since the previous loaded day.
with facts as (
    select coin_id,
           case when isnan(price) then null else price end as price,
           case when isnan(volume) then null else volume end as volume,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           "timestamp", snapshot_date
    from price_facts
),
market_mart as (
    select snapshot_date, count(distinct coin_id) as total_coins, avg(price) as avg_price_all_coins,
           sum(volume) as total_volume, sum(market_cap) as total_market_cap
    from facts group by snapshot_date
),
l as (
    select snapshot_date, total_volume,
           lag(snapshot_date) over (order by snapshot_date) as prev_date,
           lag(total_volume) over (order by snapshot_date) as prev_total_volume
    from market_mart
)
select snapshot_date, total_volume, prev_date, prev_total_volume,
       total_volume - prev_total_volume as change,
       case when prev_total_volume <> 0 then (total_volume - prev_total_volume) / prev_total_volume end as pct_change
from l
