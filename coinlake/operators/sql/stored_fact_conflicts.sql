-- Deduplicated raw observations whose key is already stored.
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
stored as (
    select coin_id, "timestamp", snapshot_date,
           case when isnan(price) then null else price end as price,
           case when isnan(volume) then null else volume end as volume,
           case when isnan(market_cap) then null else market_cap end as market_cap
    from (select *, row_number() over (partition by coin_id, "timestamp" order by snapshot_date) as rn
          from price_facts) where rn = 1
)
select n.coin_id, n."timestamp", n.snapshot_date as new_snapshot_date,
       s.snapshot_date as stored_snapshot_date, n.price as new_price, s.price as stored_price,
       (n.price is not distinct from s.price and n.volume is not distinct from s.volume
        and n.market_cap is not distinct from s.market_cap) as same_measures
from deduped n join stored s on n.coin_id = s.coin_id and n."timestamp" = s."timestamp"
