-- Not-null, key and foreign-key rules for the rows of 2024-03-15.
with processed as (
    select batch_id, ingest_seq, id as coin_id, symbol,
           case when isnan(current_price) then null else current_price end as price,
           case when isnan(market_cap) then null else market_cap end as market_cap,
           case when isnan(total_volume) then null else total_volume end as volume,
           "timestamp", cast(snapshot_date as date) as snapshot_date, feed, landed_at
    from raw_quotes
),
d as (select * from processed where snapshot_date = date '2024-03-15'),
firsts as (
    select * from (select *, row_number() over (partition by coin_id, "timestamp"
                                                order by "timestamp", batch_id, ingest_seq, landed_at) as rn from d)
    where rn = 1
),
known as (
    select coin_id from coin_dim
    union select coin_id from d where coin_id is not null and symbol is not null
)
select 1 as rule_order, 'null_coin_id' as rule, count(*) filter (where coin_id is null) as observed,
       count(*) filter (where coin_id is null) = 0 as passed from d
union all select 2, 'null_symbol', count(*) filter (where symbol is null),
       count(*) filter (where symbol is null) = 0 from d
union all select 3, 'null_timestamp', count(*) filter (where "timestamp" is null),
       count(*) filter (where "timestamp" is null) = 0 from d
union all select 4, 'orphan_facts', count(*), count(*) = 0 from firsts
    where coin_id is null or coin_id not in (select coin_id from known)
