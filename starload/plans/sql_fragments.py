"""SQL fragments, in DuckDB's dialect, shared by the SQL restatements that test
the jobs. They restate the label and time rules in a second engine:

* ``ulower(x)``: DuckDB's ``lower`` maps the dotted capital I to a plain ``i`` and never
  produces a final sigma, so both Unicode rules are applied by hand.
* ``ukey(x)``: surrogate key, null for null or empty labels.
* ``thour(s)``: clock hour of strictly formatted trip time text.
"""


def ulower(x: str) -> str:
    return (
        f"regexp_replace(lower(replace({x}, 'İ', 'i' || chr(775))), "
        r"'(\p{L})σ(\P{L}|$)', '\1ς\2', 'g')"
    )


def ukey(x: str) -> str:
    return f"(CASE WHEN {x} <> '' THEN sha256({ulower(x)}) END)"


def ttime(s: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END)"
    )


def thour(s: str) -> str:
    return f"date_trunc('hour', {ttime(s)})"


def cells_cte(name: str, where: str = "true") -> str:
    """Trip counts per region key, datasource key and hour of the lines passing ``where``."""
    return f"""{name} AS (
  SELECT {ukey('region')} AS cdregion, {ukey('datasource')} AS cddatasource,
         {thour('datetime')} AS datetime, count(*) AS count_trips
  FROM trip_lines WHERE {where} GROUP BY ALL)"""


def added_to_prior(cells: str) -> str:
    """The prior fact with the cells of CTE ``cells`` added in."""
    return f"""SELECT cdregion, cddatasource, datetime, CAST(sum(count_trips) AS BIGINT) AS count_trips
  FROM (SELECT cdregion, cddatasource, datetime, count_trips FROM trip_cells_prior
        UNION ALL SELECT * FROM {cells})
  GROUP BY ALL"""


# Trip counts of all lines per region key, datasource key and hour.
NEW_CELLS_CTE = cells_cte("new_cells")

# Raw form of the landed lines: empty text as null, trip time typed.
RAW_LINES_SELECT = f"""SELECT batch_id, nullif(region, '') AS region, nullif(start_point, '') AS start_point,
       nullif(end_point, '') AS end_point, {ttime('datetime')} AS datetime,
       nullif(datasource, '') AS datasource, nullif(notes, '') AS notes
FROM trip_lines"""


def first_members_cte(name: str, label: str, key: str, prior: str) -> str:
    """The dimension after loading every batch in ascending batch_id onto ``prior``."""
    return f"""{name}_lines AS (
  SELECT batch_id, {label} AS label, {ukey(label)} AS k FROM trip_lines WHERE {label} <> ''),
{name}_first AS (SELECT k, min(batch_id) AS b FROM {name}_lines GROUP BY k),
{name}_new AS (
  SELECT l.k AS {key}, min(l.label) AS {label}
  FROM {name}_lines l JOIN {name}_first f ON l.k = f.k AND l.batch_id = f.b GROUP BY l.k),
{name} AS (
  SELECT {key}, {label} FROM {prior}
  UNION ALL
  SELECT {key}, {label} FROM {name}_new WHERE {key} NOT IN (SELECT {key} FROM {prior}))"""


# F: the fact after all trip lines are added to the prior fact; R, S: the dimensions.
STAR_CTES = f"""{NEW_CELLS_CTE},
F AS ({added_to_prior('new_cells')}),
{first_members_cte('R', 'region', 'cdregion', 'region_dim_prior')},
{first_members_cte('S', 'datasource', 'cddatasource', 'source_dim_prior')}"""
