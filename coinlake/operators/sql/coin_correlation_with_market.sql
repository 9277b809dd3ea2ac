-- Correlation of each coin's daily returns with the market's daily cap change.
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
),
returns as (
    select coin_id, snapshot_date, prev_date, avg_price, prev_avg_price,
           case when prev_avg_price > 0 then avg_price / prev_avg_price - 1 end as daily_return
    from (select coin_id, snapshot_date, avg_price,
                 lag(snapshot_date) over (partition by coin_id order by snapshot_date) as prev_date,
                 lag(avg_price) over (partition by coin_id order by snapshot_date) as prev_avg_price
          from coin_mart)
),
mk as (
    select snapshot_date,
           case when lag(total_market_cap) over (order by snapshot_date) > 0
                then total_market_cap / lag(total_market_cap) over (order by snapshot_date) - 1 end as mc
    from market_mart
),
j as (
    select r.coin_id, r.daily_return as x, mk.mc as y,
           (r.daily_return is not null and mk.mc is not null) as paired
    from returns r left join mk on r.snapshot_date = mk.snapshot_date
),
s as (
    select coin_id, count(*) filter (where paired) as days,
           corr(case when paired then x end, case when paired then y end) as c,
           var_pop(case when paired then x end) as vx, var_pop(case when paired then y end) as vy
    from j group by coin_id
)
select coin_id, days, case when days >= 10 and vx > 0 and vy > 0 then c end as correlation from s
