-- One row per processed row and broken not-null rule.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
)
select 'null_coin_id' as rule, batch_id, ingest_seq, coin_id, symbol, "timestamp", snapshot_date
from processed where coin_id is null
union all
select 'null_symbol', batch_id, ingest_seq, coin_id, symbol, "timestamp", snapshot_date
from processed where symbol is null
union all
select 'null_timestamp', batch_id, ingest_seq, coin_id, symbol, "timestamp", snapshot_date
from processed where "timestamp" is null
