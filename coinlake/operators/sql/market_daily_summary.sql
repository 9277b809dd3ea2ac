-- Market-wide daily totals over the whole fact history.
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
)
select * from market_mart
