-- Failing data-quality rules per extract run, over each position's earliest landing.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
pos as (
    select * from (select *, row_number() over (partition by batch_id, ingest_seq order by landed_at) as rn
                   from processed) where rn = 1
),
r as (
    select batch_id, min(feed) as feed,
           count(*) filter (where symbol is null) as null_symbol,
           count(*) filter (where price is null) as null_price,
           count(*) filter (where price < 0) as negative_price,
           count(distinct coin_id) as coins
    from pos group by batch_id
),
d as (
    select batch_id, count(*) filter (where n >= 2) as duplicate_coin
    from (select batch_id, coin_id, count(*) as n from pos where coin_id is not null group by 1, 2)
    group by batch_id
),
a as (
    select batch_id, 'null_symbol' as rule, null_symbol as observed, null_symbol > 0 as failed from r
    union all select batch_id, 'null_price', null_price, null_price > 0 from r
    union all select batch_id, 'negative_price', negative_price, negative_price > 0 from r
    union all select r.batch_id, 'duplicate_coin', coalesce(d.duplicate_coin, 0), coalesce(d.duplicate_coin, 0) > 0
              from r left join d on r.batch_id = d.batch_id
    union all select batch_id, 'few_coins', coins, feed = 'markets' and coins < 10 from r
)
select batch_id, rule, observed from a where failed
