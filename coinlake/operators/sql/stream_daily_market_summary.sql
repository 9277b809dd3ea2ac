-- Market-wide daily summary over each capture's first arrival.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
arrivals as (
    select * from (select *, row_number() over (partition by coin_id, "timestamp"
                                                order by landed_at, batch_id, ingest_seq) as rn
                   from processed where coin_id is not null and "timestamp" is not null)
    where rn = 1
)
select snapshot_date, count(distinct coin_id) as total_coins, avg(price) as avg_price_all_coins,
       sum(volume) as total_volume, sum(market_cap) as total_market_cap
from arrivals group by snapshot_date
