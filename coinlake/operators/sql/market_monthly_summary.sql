-- Monthly market-wide totals.
with facts as (
    select coin_id,
           case when isnan(price) then null else price end as price,
           case when isnan(volume) then null else volume end as volume,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           "timestamp", snapshot_date
    from price_facts
)
select cast(year(snapshot_date) * 100 + month(snapshot_date) as integer) as ym,
       count(distinct coin_id) as total_coins, avg(price) as avg_price_all_coins,
       sum(volume) as total_volume, sum(market_cap) as total_market_cap,
       count(distinct snapshot_date) as days
from facts group by 1
