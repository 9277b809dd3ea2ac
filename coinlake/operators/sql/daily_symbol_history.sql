-- The symbol each logical day's upsert keeps per coin, and whether it changed since the coin's previous day.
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
)
select coin_id, snapshot_date, symbol,
       symbol <> lag(symbol) over (partition by coin_id order by snapshot_date) as renamed
from history
