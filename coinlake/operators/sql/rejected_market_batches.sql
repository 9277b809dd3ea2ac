-- Extract runs that page ingestion rejects, with the first reason that applies.
with used as (
    select batch_id, page_no, page_id, requested_at, body from (
        select *, row_number() over (partition by batch_id, page_no order by page_id desc) as rn
        from market_pages where http_status = 200) where rn = 1
),
runs as (
    select batch_id, min(run_date) as run_date, count(distinct page_no) as pages,
           count(*) as fetches, max(page_no) as max_page
    from market_pages group by batch_id
),
parsed as (
    select batch_id, page_no, requested_at,
           case when json_valid(body) and json_type(body) = 'ARRAY'
                then cast(json(body) as json[]) end as elems
    from used
),
checked as (
    select *, elems is not null
              and coalesce(list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT')), true) as valid
    from parsed
),
elems as (
    select batch_id, page_no, unnest(elems) as e, generate_subscripts(elems, 1) - 1 as pos
    from checked where valid
),
run_used as (
    select batch_id, count(*) filter (where page_no >= 1) as used_pages,
           count(*) filter (where not valid) as invalid, min(requested_at) as first_request
    from checked group by batch_id
),
run_fields as (
    select batch_id,
           bool_or(json_exists(e, '$.id')) and bool_or(json_exists(e, '$.symbol'))
             and bool_or(json_exists(e, '$.current_price')) and bool_or(json_exists(e, '$.market_cap'))
             and bool_or(json_exists(e, '$.total_volume')) as all_fields,
           bool_or(coalesce(json_type(e, '$.current_price') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'), false)
                or coalesce(json_type(e, '$.market_cap') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'), false)
                or coalesce(json_type(e, '$.total_volume') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'), false)) as any_bad
    from elems group by batch_id
),
verdicts as (
    select r.batch_id, r.run_date, r.pages, r.fetches, u.first_request,
           case when coalesce(u.used_pages, 0) < r.max_page then 'missing_page'
                when u.invalid > 0 then 'invalid_json'
                when not coalesce(f.all_fields, false) then 'missing_field'
                when coalesce(f.any_bad, false) then 'bad_type' end as reason
    from runs r left join run_used u on r.batch_id = u.batch_id
                left join run_fields f on r.batch_id = f.batch_id
)
select batch_id, run_date, reason, pages, fetches from verdicts where reason is not null
