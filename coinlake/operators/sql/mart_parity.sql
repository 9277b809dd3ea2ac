-- Daily coin metrics of the warehouse against those recomputed from the raw zone.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
deduped as (
    select * from (select *, row_number() over (partition by coin_id, "timestamp"
                                                order by batch_id, ingest_seq, landed_at) as rn
                   from processed where coin_id is not null and "timestamp" is not null)
    where rn = 1
),
facts as (
    select coin_id, case when isnan(price) then null else price end as price,
           case when isnan(volume) then null else volume end as volume,
           case when isnan(market_cap) then null else market_cap end as market_cap, snapshot_date
    from price_facts
),
l as (
    select coin_id, snapshot_date, avg(price) as avg_price, max(price) as max_price, min(price) as min_price,
           avg(volume) as avg_volume, avg(market_cap) as avg_market_cap, count(*) as observations
    from facts group by 1, 2
),
r as (
    select coin_id, snapshot_date, avg(price) as avg_price, max(price) as max_price, min(price) as min_price,
           avg(volume) as avg_volume, avg(market_cap) as avg_market_cap, count(*) as observations
    from deduped group by 1, 2
),
j as (
    select coalesce(l.coin_id, r.coin_id) as coin_id, coalesce(l.snapshot_date, r.snapshot_date) as snapshot_date,
           l.coin_id is not null as has_l, r.coin_id is not null as has_r, l.avg_price as la, r.avg_price as ra,
           l.observations = r.observations
           and (l.avg_price is null and r.avg_price is null or abs(l.avg_price - r.avg_price) <= 1e-9 * greatest(abs(l.avg_price), abs(r.avg_price)))
           and (l.max_price is null and r.max_price is null or abs(l.max_price - r.max_price) <= 1e-9 * greatest(abs(l.max_price), abs(r.max_price)))
           and (l.min_price is null and r.min_price is null or abs(l.min_price - r.min_price) <= 1e-9 * greatest(abs(l.min_price), abs(r.min_price)))
           and (l.avg_volume is null and r.avg_volume is null or abs(l.avg_volume - r.avg_volume) <= 1e-9 * greatest(abs(l.avg_volume), abs(r.avg_volume)))
           and (l.avg_market_cap is null and r.avg_market_cap is null or abs(l.avg_market_cap - r.avg_market_cap) <= 1e-9 * greatest(abs(l.avg_market_cap), abs(r.avg_market_cap))) as same
    from l full outer join r on l.coin_id = r.coin_id and l.snapshot_date = r.snapshot_date
)
select coin_id, snapshot_date,
       case when not has_r then 'only_left' when not has_l then 'only_right'
            when coalesce(same, false) then 'equal' else 'different' end as status,
       la as left_avg_price, ra as right_avg_price
from j
