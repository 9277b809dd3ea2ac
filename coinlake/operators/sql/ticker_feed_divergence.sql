-- Ticker prices against the latest ranked-market price of the preceding hour (as-of join).
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
f as (
    select feed, coin_id, "timestamp", price from (
        select *, row_number() over (partition by feed, coin_id, "timestamp"
                                     order by batch_id, ingest_seq, landed_at) as rn
        from processed where feed = 'ticker' or (coin_id is not null and "timestamp" is not null))
    where rn = 1
),
t as (select * from f where feed = 'ticker'),
m as (select * from f where feed = 'markets'),
j as (
    select t.coin_id, t."timestamp" as ticker_timestamp, t.price as ticker_price,
           m."timestamp" as mts, m.price as mprice
    from t asof left join m on t.coin_id = m.coin_id and t."timestamp" >= m."timestamp"
),
k as (
    select coin_id, ticker_timestamp, ticker_price,
           case when mts >= ticker_timestamp - interval 3600 second then mts end as market_timestamp,
           case when mts >= ticker_timestamp - interval 3600 second then mprice end as market_price
    from j
)
select coin_id, ticker_timestamp, ticker_price, market_timestamp, market_price,
       case when market_price <> 0 and ticker_price is not null
            then (ticker_price - market_price) / market_price * 100 end as diff_pct
from k
