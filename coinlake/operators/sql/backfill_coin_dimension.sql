-- The dimension after loading every valid logical day in date order.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
valid_days as (
    select snapshot_date from processed group by snapshot_date
    having count(*) filter (where coin_id is null or symbol is null or "timestamp" is null) = 0
),
v as (select * from processed where snapshot_date in (select snapshot_date from valid_days)),
pair_firsts as (
    select * from (select *, row_number() over (partition by snapshot_date, coin_id, symbol
                                                order by "timestamp", batch_id, ingest_seq, landed_at) as rn
                   from v) where rn = 1
),
day_winners as (
    select * from (select *, row_number() over (partition by snapshot_date, coin_id
                                                order by "timestamp" desc, batch_id desc, ingest_seq desc,
                                                         landed_at desc) as wr
                   from pair_firsts) where wr = 1
),
latest as (
    select coin_id, symbol from (
        select *, row_number() over (partition by coin_id order by snapshot_date desc) as lr
        from day_winners) where lr = 1
)
select coin_id, symbol from coin_dim where coin_id not in (select coin_id from latest)
union all
select coin_id, symbol from latest
