-- Each coin's share of the day's summed average market cap.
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
t as (select snapshot_date, sum(avg_market_cap) as s from coin_mart group by snapshot_date)
select m.coin_id, m.snapshot_date, m.avg_market_cap,
       case when m.avg_market_cap is not null and t.s > 0 then m.avg_market_cap / t.s end as share
from coin_mart m join t on m.snapshot_date = t.snapshot_date
