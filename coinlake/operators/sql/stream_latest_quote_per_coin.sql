-- Each coin's most recent priced quote; ties on time go to the first in run order.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
)
select coin_id, symbol, price, market_cap, volume, "timestamp", snapshot_date from (
    select *, row_number() over (partition by coin_id
                                 order by "timestamp" desc, batch_id, ingest_seq, landed_at) as rn
    from processed where coin_id is not null and price is not null)
where rn = 1
