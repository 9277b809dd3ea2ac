-- One fact row per (coin_id, timestamp): the first in run order.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
deduped as (
    select coin_id, price, volume, market_cap, "timestamp", snapshot_date, batch_id, ingest_seq
    from (select *, row_number() over (partition by coin_id, "timestamp"
                                       order by batch_id, ingest_seq, landed_at) as rn
          from processed where coin_id is not null and "timestamp" is not null)
    where rn = 1
)
select * from deduped
