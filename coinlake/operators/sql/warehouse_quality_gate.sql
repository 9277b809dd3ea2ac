-- The ten warehouse rules for 2023-11-15.
with facts as (
    select coin_id,
           case when isnan(price) then null else price end as price,
           case when isnan(volume) then null else volume end as volume,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           "timestamp", snapshot_date
    from price_facts
),
d as (select * from facts where snapshot_date = date '2023-11-15'),
m as (
    select count(*) as m1,
           count(*) filter (where coin_id is null) as m2,
           count(*) filter (where "timestamp" is null) as m3,
           (select count(*) from (select coin_id, "timestamp" from d group by 1, 2 having count(*) > 1)) as m4,
           (select count(*) from d where coin_id is null or coin_id not in (select coin_id from coin_dim)) as m5,
           count(*) filter (where price < 0) as m7,
           count(*) filter (where volume < 0) as m8,
           count(*) filter (where market_cap < 0) as m9,
           count(distinct coin_id) as m10
    from d
)
select 1 as rule_order, 'row_count' as rule, m1 as observed, m1 > 0 as passed from m
union all select 2, 'null_coin_id', m2, m2 = 0 from m
union all select 3, 'null_timestamp', m3, m3 = 0 from m
union all select 4, 'duplicate_keys', m4, m4 = 0 from m
union all select 5, 'orphan_facts', m5, m5 = 0 from m
union all select 6, 'freshness', m1, m1 > 0 from m
union all select 7, 'negative_price', m7, m7 = 0 from m
union all select 8, 'negative_volume', m8, m8 = 0 from m
union all select 9, 'negative_market_cap', m9, m9 = 0 from m
union all select 10, 'min_coins', m10, m10 >= 10 from m
