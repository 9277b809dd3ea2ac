-- The fact rows that loading 2024-03-15 inserts, with their raw position.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
d as (select * from processed where snapshot_date = date '2024-03-15'),
valid as (
    select count(*) filter (where coin_id is null or symbol is null or "timestamp" is null) = 0 as ok
    from d
),
firsts as (
    select * from (select *, row_number() over (partition by coin_id, "timestamp"
                                                order by batch_id, ingest_seq, landed_at) as rn
                   from d where coin_id is not null and "timestamp" is not null)
    where rn = 1
),
ins as (
    select f.* from firsts f
    where (select ok from valid)
      and not exists (select 1 from price_facts p where p.coin_id = f.coin_id and p."timestamp" = f."timestamp")
)
select coin_id, "timestamp", price, volume, market_cap, snapshot_date, batch_id, ingest_seq from ins
