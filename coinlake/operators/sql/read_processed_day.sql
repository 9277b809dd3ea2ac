-- The processed rows of logical day 2024-03-15.
select batch_id, ingest_seq, id as coin_id, symbol,
       case when isnan(current_price) then null else current_price end as price,
       case when isnan(market_cap) then null else market_cap end as market_cap,
       case when isnan(total_volume) then null else total_volume end as volume,
       "timestamp", cast(snapshot_date as date) as snapshot_date
from raw_quotes where cast(snapshot_date as date) = date '2024-03-15'
