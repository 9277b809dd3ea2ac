-- Exponential moving average (alpha 0.25) of each coin's daily average price over its loaded days.
with recursive facts as (
    select coin_id, case when isnan(price) then null else price end as price, snapshot_date from price_facts
),
m as (
    select coin_id, snapshot_date, avg(price) as avg_price,
           row_number() over (partition by coin_id order by snapshot_date) as k
    from facts group by coin_id, snapshot_date
),
e as (
    select coin_id, snapshot_date, avg_price, k, avg_price as ema from m where k = 1
    union all
    select m.coin_id, m.snapshot_date, m.avg_price, m.k,
           case when m.avg_price is null then e.ema when e.ema is null then m.avg_price
                else 0.25 * m.avg_price + 0.75 * e.ema end
    from e join m on m.coin_id = e.coin_id and m.k = e.k + 1
)
select coin_id, snapshot_date, avg_price, ema from e
