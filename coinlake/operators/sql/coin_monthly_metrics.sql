-- Monthly price statistics per coin.
with facts as (
    select coin_id,
           case when isnan(price) then null else price end as price,
           case when isnan(volume) then null else volume end as volume,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           "timestamp", snapshot_date
    from price_facts
)
select coin_id, cast(year(snapshot_date) * 100 + month(snapshot_date) as integer) as ym,
       avg(price) as avg_price, max(price) as max_price, min(price) as min_price,
       count(*) as observations, count(distinct snapshot_date) as days
from facts group by 1, 2
