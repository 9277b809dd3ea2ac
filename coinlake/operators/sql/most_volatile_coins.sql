-- Per day, the five coins with the widest relative price range.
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
v as (
    select snapshot_date, coin_id,
           case when min_price <> 0 then (max_price - min_price) / min_price end as volatility
    from coin_mart
),
r as (
    select *, row_number() over (partition by snapshot_date
                                 order by volatility desc nulls last, coin_id) as rank
    from v
)
select snapshot_date, cast(rank as integer) as rank, coin_id, volatility from r where rank <= 5
