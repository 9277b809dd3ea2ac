-- The ten model tests over all history.
with coin_mart as (select coin_id, snapshot_date from price_facts group by coin_id, snapshot_date),
market_mart as (select snapshot_date from price_facts group by snapshot_date),
t as (
    select 'not_null_stg_fact_price_coin_id' as test, (select count(*) from price_facts where coin_id is null) as failures
    union all select 'not_null_stg_fact_price_timestamp', (select count(*) from price_facts where "timestamp" is null)
    union all select 'not_null_stg_fact_price_snapshot_date', (select count(*) from price_facts where snapshot_date is null)
    union all select 'not_null_stg_dim_coin_coin_id', (select count(*) from coin_dim where coin_id is null)
    union all select 'not_null_stg_dim_coin_symbol', (select count(*) from coin_dim where symbol is null)
    union all select 'unique_stg_dim_coin_coin_id',
        (select count(*) from (select coin_id from coin_dim where coin_id is not null group by coin_id having count(*) > 1))
    union all select 'not_null_mart_daily_coin_metrics_coin_id', (select count(*) from coin_mart where coin_id is null)
    union all select 'not_null_mart_daily_coin_metrics_snapshot_date', (select count(*) from coin_mart where snapshot_date is null)
    union all select 'not_null_mart_daily_market_summary_snapshot_date', (select count(*) from market_mart where snapshot_date is null)
    union all select 'unique_mart_daily_market_summary_snapshot_date',
        (select count(*) from (select snapshot_date from market_mart where snapshot_date is not null group by snapshot_date having count(*) > 1))
)
select test, failures, failures <> 0 as should_warn, failures <> 0 as should_error from t
