-- What the dimension upsert of 2024-03-15 does to each incoming coin.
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
pair_firsts as (
    select * from (select *, row_number() over (partition by coin_id, symbol
                                                order by "timestamp", batch_id, ingest_seq, landed_at) as rn
                   from d) where rn = 1
),
winners as (
    select coin_id, symbol from (
        select *, row_number() over (partition by coin_id
                                     order by "timestamp" desc, batch_id desc, ingest_seq desc, landed_at desc) as wr
        from pair_firsts) where wr = 1
)
select w.coin_id, c.symbol as old_symbol, w.symbol as new_symbol,
       case when c.coin_id is null then 'insert' when c.symbol <> w.symbol then 'update'
            else 'unchanged' end as action
from winners w left join coin_dim c on w.coin_id = c.coin_id
where (select ok from valid)
