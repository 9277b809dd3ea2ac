-- Coins seen under several symbols within a logical day, with the upsert's winner.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
p as (select * from processed where coin_id is not null and symbol is not null),
firsts as (
    select * from (
        select *, row_number() over (partition by snapshot_date, coin_id, symbol
                                     order by "timestamp", batch_id, ingest_seq, landed_at) as rn
        from p) where rn = 1
),
ranked as (
    select *, row_number() over (partition by snapshot_date, coin_id
                                 order by "timestamp" desc, batch_id desc, ingest_seq desc, landed_at desc) as wr
    from firsts
)
select snapshot_date, coin_id, count(*) as symbols, list_sort(list(symbol)) as symbol_list,
       max(case when wr = 1 then symbol end) as winner
from ranked group by snapshot_date, coin_id having count(*) >= 2
