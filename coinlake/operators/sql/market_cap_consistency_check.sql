-- Raw records whose market cap disagrees with price times circulating supply.
with f as (
    select * from (
        select *, row_number() over (partition by batch_id, ingest_seq order by landed_at) as rn
        from raw_quotes) where rn = 1
),
c as (
    select batch_id, ingest_seq, id,
           case when isnan(current_price) then null else current_price end as current_price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(circulating_supply) then null else circulating_supply end as circulating_supply
    from f
),
x as (
    select *, current_price * circulating_supply as implied_market_cap from c
    where current_price > 0 and circulating_supply > 0 and market_cap is not null
)
select batch_id, ingest_seq, id, current_price, market_cap, circulating_supply, implied_market_cap,
       (market_cap - implied_market_cap) / implied_market_cap as rel_diff
from x where abs(market_cap - implied_market_cap) > 0.01 * implied_market_cap
