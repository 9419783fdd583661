-- The ten largest paying accounts per month.
with source_records as (select * from subscription_records),
-- include: arr_by_level_changes
, ranked as (
    select date_month, account_id, monthly_arr,
           row_number() over (partition by date_month order by monthly_arr desc, account_id asc) as arr_rank
    from known_fact where is_active
)
select date_month, arr_rank::integer as arr_rank, account_id, monthly_arr from ranked where arr_rank <= 10
