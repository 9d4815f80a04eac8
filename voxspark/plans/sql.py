"""Reference SQL building blocks (portable Spark SQL / DuckDB) used by the query modules.

Each query module states, beside its code, a SQL text that computes the same
result over the tables registered under their names; the tests compare both.
"""

from voxspark.catalog import LABEL_COLUMNS, MISSING_TOKENS


def is_nan(expr: str) -> str:
    """NaN test that also holds for NaN values read from Parquet by DuckDB."""
    return f"(cast({expr} as varchar) in ('nan', '-nan', 'NaN'))"


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


LABEL_LIST = ", ".join(LABEL_COLUMNS)
_KNOWN = " and ".join(f"{c} is not null and not {is_nan(c)}" for c in LABEL_COLUMNS)
_TRIMMED = r"regexp_replace(series_uid, '^\s+|\s+$', '', 'g')"
_VEC = " || ',' || ".join(f"cast({c} as varchar)" for c in LABEL_COLUMNS)

# Usable label rows: trimmed present id, all labels known, latest row per id, conflicting ids dropped.
USABLE_LABELS_SQL = f"""
select series_uid, {LABEL_LIST}, patient_age, patient_sex, modality, labeled_at
from (
  select t.*,
    max(labeled_at) over (partition by series_uid) as _latest,
    row_number() over (partition by series_uid order by labeled_at desc nulls last,
      patient_age desc nulls last, patient_sex desc nulls last, modality desc nulls last) as _rn
  from (
    select case when {_TRIMMED} in ({quoted(MISSING_TOKENS)}) then null else {_TRIMMED} end as series_uid,
      {LABEL_LIST}, patient_age, patient_sex, modality, labeled_at
    from series_labels
  ) t
  where series_uid is not null and {_KNOWN}
) r
where _rn = 1 and series_uid in (
  select series_uid from (
    select series_uid, labeled_at, {_VEC} as _vec,
      max(labeled_at) over (partition by series_uid) as _latest
    from (
      select case when {_TRIMMED} in ({quoted(MISSING_TOKENS)}) then null else {_TRIMMED} end as series_uid,
        {LABEL_LIST}, labeled_at
      from series_labels
    ) t2
    where series_uid is not null and {_KNOWN}
  ) v
  where labeled_at = _latest
  group by series_uid
  having count(distinct _vec) = 1
)
"""

# Usable labels in long form: one row per (series, label) in catalogue order.
LONG_LABELS_SQL = f"""
select u.series_uid, c.label_idx, c.column_name as label, u.y
from (unpivot ({USABLE_LABELS_SQL}) on {LABEL_LIST} into name label value y) u
join label_catalog c on c.column_name = u.label
"""

# Out-of-fold scores with probability and target.
OOF_PROBS_SQL = f"""
select s.cv_id, s.fold, s.series_uid, s.label, s.logit,
  1.0 / (1.0 + exp(-s.logit)) as prob, l.y as target
from oof_scores s join ({LONG_LABELS_SQL}) l on s.series_uid = l.series_uid and s.label = l.label
"""


def auc_sql(source: str, group_cols: str) -> str:
    """Tie-aware AUC per group of ``source`` by the rank-sum formula (average ranks)."""
    return f"""
select {group_cols}, cast(sum(case when target = 1 then 1 else 0 end) as bigint) as n_pos,
  cast(sum(case when target = 0 then 1 else 0 end) as bigint) as n_neg,
  case when sum(case when target = 1 then 1 else 0 end) > 0 and sum(case when target = 0 then 1 else 0 end) > 0
    then (sum(case when target = 1 then _r else 0 end)
          - sum(case when target = 1 then 1 else 0 end) * (sum(case when target = 1 then 1 else 0 end) + 1) / 2.0)
         / (sum(case when target = 1 then 1 else 0 end) * 1.0 * sum(case when target = 0 then 1 else 0 end))
    else cast('NaN' as double) end as auc
from (
  select *, (rank() over (partition by {group_cols} order by prob)
            + count(*) over (partition by {group_cols}, prob) - 1 + rank() over (partition by {group_cols} order by prob)) / 2.0 as _r
  from (select * from ({source}) x where target in (0, 1) and prob is not null and not {is_nan('prob')}) y
) z
group by {group_cols}
"""
