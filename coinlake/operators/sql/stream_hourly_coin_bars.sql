-- Hourly bars over rows landing within a day of their ingestion time.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
kept as (select * from processed where epoch_us(landed_at) - epoch_us("timestamp") <= 86400000000),
deduped as (
    select * from (select *, row_number() over (partition by coin_id, "timestamp"
                                                order by batch_id, ingest_seq, landed_at) as rn
                   from kept where coin_id is not null and "timestamp" is not null)
    where rn = 1 and price is not null
)
select coin_id, date_trunc('hour', "timestamp") as hour, arg_min(price, "timestamp") as open,
       max(price) as high, min(price) as low, arg_max(price, "timestamp") as close, count(*) as captures
from deduped group by 1, 2
