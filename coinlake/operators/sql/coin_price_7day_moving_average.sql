-- Seven-day trailing average of each coin's daily average price.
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
w as (
    select coin_id, snapshot_date,
           avg(avg_price) over win as a, count(avg_price) over win as n
    from coin_mart
    window win as (partition by coin_id order by snapshot_date
                   range between interval 6 days preceding and current row)
)
select coin_id, snapshot_date, case when n > 0 then a end as ma7, n as days_in_window from w
