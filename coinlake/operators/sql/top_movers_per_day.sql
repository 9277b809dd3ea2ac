-- Per day, the five coins whose average price moved most.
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
returns as (
    select coin_id, snapshot_date, prev_date, avg_price, prev_avg_price,
           case when prev_avg_price > 0 then avg_price / prev_avg_price - 1 end as daily_return
    from (select coin_id, snapshot_date, avg_price,
                 lag(snapshot_date) over (partition by coin_id order by snapshot_date) as prev_date,
                 lag(avg_price) over (partition by coin_id order by snapshot_date) as prev_avg_price
          from coin_mart)
),
r as (
    select *, row_number() over (partition by snapshot_date
                                 order by abs(daily_return) desc, coin_id) as rank
    from returns where daily_return is not null
)
select snapshot_date, cast(rank as integer) as rank, coin_id, daily_return from r where rank <= 5
