-- Analytical store gate for 2023-11-15.
with facts as (
    select coin_id,
           case when isnan(price) then null else price end as price,
           case when isnan(volume) then null else volume end as volume,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           "timestamp", snapshot_date
    from price_facts
),
d as (select * from facts where snapshot_date = date '2023-11-15')
select 1 as rule_order, 'row_count' as rule, count(*) as observed, count(*) > 0 as passed from d
union all
select 2, 'negative_price', count(*) filter (where price < 0), count(*) filter (where price < 0) = 0 from d
