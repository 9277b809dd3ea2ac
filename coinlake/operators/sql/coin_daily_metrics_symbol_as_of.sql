-- Daily coin metrics with the symbol in force on each day (as-of join on the symbol history).
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol, "timestamp", landed_at,
           cast(snapshot_date as date) as snapshot_date
    from raw_quotes where id is not null and symbol is not null
),
pair_firsts as (
    select * from (select *, row_number() over (partition by snapshot_date, coin_id, symbol
                                                order by "timestamp", batch_id, ingest_seq, landed_at) as rn
                   from processed) where rn = 1
),
history as (
    select coin_id, snapshot_date, symbol from (
        select *, row_number() over (partition by snapshot_date, coin_id
                                     order by "timestamp" desc, batch_id desc, ingest_seq desc, landed_at desc) as wr
        from pair_firsts) where wr = 1
),
facts as (
    select coin_id, case when isnan(price) then null else price end as price,
           case when isnan(volume) then null else volume end as volume,
           case when isnan(market_cap) then null else market_cap end as market_cap, snapshot_date
    from price_facts
),
coin_mart as (
    select coin_id, snapshot_date, avg(price) as avg_price, max(price) as max_price, min(price) as min_price,
           avg(volume) as avg_volume, avg(market_cap) as avg_market_cap, count(*) as observations
    from facts group by coin_id, snapshot_date
)
select m.coin_id, h.symbol, m.snapshot_date, m.avg_price, m.max_price, m.min_price, m.avg_volume,
       m.avg_market_cap, m.observations
from coin_mart m asof left join history h on m.coin_id = h.coin_id and m.snapshot_date >= h.snapshot_date
