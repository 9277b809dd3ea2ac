-- The ten warehouse rules for every logical day.
with facts as (
    select coin_id,
           case when isnan(price) then null else price end as price,
           case when isnan(volume) then null else volume end as volume,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           "timestamp", snapshot_date
    from price_facts
),
m as (
    select snapshot_date, count(*) as m1,
           count(*) filter (where coin_id is null) as m2,
           count(*) filter (where "timestamp" is null) as m3,
           count(*) filter (where price < 0) as m7,
           count(*) filter (where volume < 0) as m8,
           count(*) filter (where market_cap < 0) as m9,
           count(distinct coin_id) as m10
    from facts group by snapshot_date
),
dk as (
    select snapshot_date, count(*) as m4 from (
        select snapshot_date, coin_id, "timestamp" from facts group by 1, 2, 3 having count(*) > 1)
    group by snapshot_date
),
o as (
    select snapshot_date, count(*) as m5 from facts f
    where coin_id is null or not exists (select 1 from coin_dim c where c.coin_id = f.coin_id)
    group by snapshot_date
),
a as (
    select m.*, coalesce(dk.m4, 0) as m4, coalesce(o.m5, 0) as m5
    from m left join dk on m.snapshot_date = dk.snapshot_date
           left join o on m.snapshot_date = o.snapshot_date
)
select snapshot_date, 1 as rule_order, 'row_count' as rule, m1 as observed, m1 > 0 as passed from a
union all select snapshot_date, 2, 'null_coin_id', m2, m2 = 0 from a
union all select snapshot_date, 3, 'null_timestamp', m3, m3 = 0 from a
union all select snapshot_date, 4, 'duplicate_keys', m4, m4 = 0 from a
union all select snapshot_date, 5, 'orphan_facts', m5, m5 = 0 from a
union all select snapshot_date, 6, 'freshness', m1, m1 > 0 from a
union all select snapshot_date, 7, 'negative_price', m7, m7 = 0 from a
union all select snapshot_date, 8, 'negative_volume', m8, m8 = 0 from a
union all select snapshot_date, 9, 'negative_market_cap', m9, m9 = 0 from a
union all select snapshot_date, 10, 'min_coins', m10, m10 >= 10 from a
