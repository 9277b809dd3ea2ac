-- Repeated fact keys per logical day, before deduplication.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
k as (select snapshot_date, coin_id, "timestamp", count(*) as n from processed group by 1, 2, 3)
select snapshot_date, cast(sum(n) as bigint) as rows,
       count(*) filter (where n > 1) as duplicate_keys,
       cast(sum(case when n > 1 then n - 1 else 0 end) as bigint) as duplicate_rows
from k group by snapshot_date
