"""Entity normalisers: landed JSON records to typed rows.

Common rules: a payload that is not a JSON object gives no row; each field
takes its first present alias; the record id must be usable (not missing,
'', 0 or false) and is output as text; text values are kept as given; dates,
timestamps and numbers are parsed strictly; `_batch_id` and `_seq` are carried.

Every normaliser is a narrow projection (no shuffle). `as_of` is the instant
statuses and days-left are computed at: a fixed instant for reports, or None
for the start of each landing's own load run, which is what a load freezes.
Rows are not de-duplicated here; exact copies (same `_seq`) are collapsed by
callers that need one row per landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun import params
from bosun.functions import rules
from bosun.functions.cleaning import clean_date, clean_number, clean_timestamp, round_to
from bosun.functions.fields import first_present, key_problem, members, truthiness, truthy_text, value_text, value_type_sql
from bosun.sources.feeds import parse_landings, run_start


def field_col(field: str) -> str:
    return f"_f_{field}"


def resolved_records(landed: DataFrame, feed: str, with_alias: bool = False,
                     objects_only: bool = True, groups: list[list[str]] | None = None) -> DataFrame:
    """Landings of a feed with one VARIANT column per alias group.

    Columns `_f_<field>` hold the resolved value (NULL when no alias is
    present), `_t_<field>` its value type, `_s_<field>` its text as a cast gives
    it and, with `with_alias`, `_a_<field>` the alias used. Only JSON-object
    landings are kept unless `objects_only` is False.
    """
    # All keys are taken out of a payload in one go, as each path into a VARIANT is walked on its own.
    groups = groups or params.ALIASES[feed]
    keys = list(dict.fromkeys(key for group in groups for key in group))
    df = parse_landings(landed).withColumns({"_values": members("_v", keys, "variant"), "_texts": members("_v", keys, "string")})
    values, types = [], []
    for group in groups:
        field, at = group[0], [keys.index(key) for key in group]
        values.append(F.coalesce(*[F.col(f"_texts.k{i}") for i in at]).alias(text_col(field)))
        values.append(first_present([(F.col(f"_texts.k{i}"), F.col(f"_values.k{i}")) for i in at]).alias(field_col(field)))
        if with_alias:
            values.append(first_present([(F.col(f"_texts.k{i}"), F.lit(key)) for i, key in zip(at, group)]).alias(alias_col(field)))
        types.append(F.expr(value_type_sql(field_col(field))).alias(type_col(field)))
    # Types are computed in a second projection, and the barrier keeps later
    # filters from being inlined into the parse, so each payload is parsed once.
    resolved = evaluate_once(df.select("*", *values).drop("payload", "_v", "_values", "_texts").select("*", *types))
    return resolved.where(F.col("_kind") == "object") if objects_only else resolved


def alias_col(field: str) -> str:
    return f"_a_{field}"


def evaluate_once(df: DataFrame) -> DataFrame:
    """Materialise every column of each row once.

    Catalyst pushes filters below projections by substituting the projected
    expressions, which would repeat the JSON parse in each predicate. Wrapping
    the row in a one-element generator keeps the expressions below it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def type_col(field: str) -> str:
    return f"_t_{field}"


def text_col(field: str) -> str:
    return f"_s_{field}"


def names(field: str) -> tuple[str, str, str]:
    """The columns with a field's value, type and text."""
    return field_col(field), type_col(field), text_col(field)


def _f(field: str) -> Column:
    return F.col(field_col(field))


def _t(field: str) -> Column:
    return F.col(type_col(field))


def _text(field: str) -> Column:
    return value_text(*names(field))


def _date(field: str) -> Column:
    return clean_date(*names(field))


def _ts(field: str) -> Column:
    return clean_timestamp(*names(field))


def _num(field: str) -> tuple[Column, Column]:
    return clean_number(*names(field))


def _as_of(as_of) -> Column:
    return run_start("_batch_id") if as_of is None else rules.as_column(as_of)


def _id_ok(field: str) -> Column:
    return key_problem(*names(field)).isNull()


def _finish(df: DataFrame, columns: list[Column], keep_overflow: bool) -> DataFrame:
    out = df.select(*columns, "_batch_id", "_seq", "_overflow")
    if keep_overflow:
        return out
    return out.where(~F.col("_overflow")).drop("_overflow")


def normalize_vessels(landed: DataFrame, as_of=None, keep_overflow: bool = False) -> DataFrame:
    df = resolved_records(landed, "vessel_feed").where(_id_ok("vesselId"))
    df = df.withColumn("_overflow", F.lit(False))
    return _finish(df, [
        _text("vesselId").alias("vessel_id"),
        _text("name").alias("name"),
        _text("imoNumber").alias("imo_number"),
        _text("flag").alias("flag"),
        _as_of(as_of).alias("synced_at"),
    ], keep_overflow)


def normalize_components(landed: DataFrame, as_of=None, keep_overflow: bool = False) -> DataFrame:
    df = resolved_records(landed, "component_feed").where(_id_ok("componentId"))
    df = df.withColumn("_overflow", F.lit(False))
    return _finish(df, [
        _text("componentId").alias("component_id"),
        F.col("_vessel_id").alias("vessel_id"),
        _text("name").alias("name"),
        _text("code").alias("code"),
        _text("type").alias("component_type"),
        truthiness(field_col("isCounter"), type_col("isCounter")).alias("is_counter"),
    ], keep_overflow)


def normalize_running_hours(landed: DataFrame, as_of=None, keep_overflow: bool = False) -> DataFrame:
    df = resolved_records(landed, "hours_feed").where(_id_ok("componentId"))
    double, exact = _num("hours")
    df = df.withColumn("_hd", double).withColumn("_hx", exact).where(F.col("_hd").isNotNull())
    hours, overflow = round_to(F.col("_hx"), F.col("_hd"), 10, 2)
    df = df.withColumn("_hours", hours).withColumn("_overflow", overflow)
    return _finish(df, [
        _text("componentId").alias("component_id"),
        F.col("_vessel_id").alias("vessel_id"),
        _ts("date").alias("recorded_at"),
        F.col("_hours").alias("hours_value"),
    ], keep_overflow)


def normalize_maintenance_jobs(landed: DataFrame, as_of=None, keep_overflow: bool = False) -> DataFrame:
    df = resolved_records(landed, "job_feed").where(_id_ok("jobId"))
    double, exact = _num("hoursAtDue")
    df = df.withColumn("_hd", F.when(double != 0, double)).withColumn("_hx", exact)
    at_due, overflow = round_to(F.col("_hx"), F.col("_hd"), 10, 2)
    df = (df.withColumn("_at_due", F.when(F.col("_hd").isNotNull(), at_due))
            .withColumn("_overflow", overflow)
            .withColumn("_due", _date("dueDate"))
            .withColumn("_closed", _ts("closedDate")))
    today = F.to_date(_as_of(as_of))
    return _finish(df, [
        _text("jobId").alias("job_id"),
        F.coalesce(truthy_text(*names("componentId")), F.lit("")).alias("component_id"),
        F.col("_vessel_id").alias("vessel_id"),
        _text("name").alias("job_name"),
        rules.job_status(F.col("_source"), F.col("_closed"), F.col("_due"), today).alias("status"),
        F.col("_due").alias("due_date"),
        F.col("_closed").alias("closed_at"),
        F.coalesce(_text("type"), F.lit("unknown")).alias("maintenance_type"),
        F.col("_at_due").alias("hours_at_due"),
        F.col("_source"),
    ], keep_overflow)


def normalize_certificates(landed: DataFrame, as_of=None, keep_overflow: bool = False) -> DataFrame:
    df = resolved_records(landed, "cert_feed").where(_id_ok("certificateId"))
    df = df.withColumn("_exp", _date("expiryDate")).withColumn("_overflow", F.lit(False))
    today = F.to_date(_as_of(as_of))
    return _finish(df, [
        _text("certificateId").alias("cert_id"),
        F.col("_vessel_id").alias("vessel_id"),
        truthy_text(*names("crewMemberId")).alias("crew_member_id"),
        _text("type").alias("cert_type"),
        _text("name").alias("cert_name"),
        _date("issueDate").alias("issued_at"),
        F.col("_exp").alias("expires_at"),
        rules.certificate_status(F.col("_exp"), today).alias("status"),
        F.datediff(F.col("_exp"), today).alias("days_until_expiry"),
    ], keep_overflow)


def contract_records(contracts: DataFrame) -> DataFrame:
    """Contract dates of every look-up; a payload that is not an object means no contract."""
    parsed = resolved_records(contracts, "contract_feed", objects_only=False)
    return parsed.select(F.col("_crew_member_id").alias("crew_member_id"), "_batch_id", "_seq",
                         _date("startDate").alias("contract_start"), _date("endDate").alias("contract_end"))


def crew_records(landed: DataFrame) -> DataFrame:
    """Typed crew landings with the contract dates that they carry themselves."""
    df = resolved_records(landed, "crew_feed").where(_id_ok("crewMemberId")).withColumn("_overflow", F.lit(False))
    return _finish(df, [
        _text("crewMemberId").alias("crew_member_id"),
        truthy_text(*names("vesselId")).alias("vessel_id"),
        _text("firstName").alias("first_name"),
        _text("lastName").alias("last_name"),
        _text("rank").alias("rank"),
        _text("nationality").alias("nationality"),
        _date("contractStart").alias("contract_start"),
        _date("contractEnd").alias("contract_end"),
    ], keep_overflow=True)


def with_contracts(crew: DataFrame, contracts: DataFrame) -> DataFrame:
    """Crew landings with the dates of the last contract look-up of the same member and load run, where it has any."""
    look = contracts.groupBy(F.col("crew_member_id").alias("_c_member"), F.col("_batch_id").alias("_c_batch")).agg(
        F.max_by(F.struct("contract_start", "contract_end"), "_seq").alias("_contract"))
    joined = crew.join(look, (crew["crew_member_id"] == look["_c_member"]) & (crew["_batch_id"] == look["_c_batch"]), "left")
    return joined.select(*[F.coalesce(f"_contract.{c}", c).alias(c) if c.startswith("contract_") else c for c in crew.columns])


def normalize_crew(landed: DataFrame, contracts: DataFrame, as_of=None,
                   keep_overflow: bool = False) -> DataFrame:
    rows = with_contracts(crew_records(landed), contract_records(contracts))
    return rows if keep_overflow else rows.drop("_overflow")


def rest_records(landed: DataFrame) -> DataFrame:
    """Every rest record with a usable crew id, compliant or not; what can't be read is NULL."""
    df = resolved_records(landed, "rest_feed").where(_id_ok("crewMemberId"))
    double, exact = _num("restHours")
    return df.select(_text("crewMemberId").alias("crew_member_id"), _date("date").alias("period_date"),
                     F.coalesce(exact, double.try_cast("decimal(38,18)")).alias("rest_hours"), "_batch_id", "_seq")


def recorded_rest_days(landed: DataFrame) -> DataFrame:
    """The days for which a crew member has a readable rest record, compliant or not, once each."""
    df = resolved_records(landed, "rest_feed").where(_id_ok("crewMemberId"))
    days = df.where(_num("restHours")[0].isNotNull()).select(
        _text("crewMemberId").alias("crew_member_id"), _date("date").alias("period_date"))
    return days.dropna().distinct()


def detect_rest_violations(landed: DataFrame, as_of=None, keep_overflow: bool = False,
                           min_rest: str = params.MIN_REST_HOURS) -> DataFrame:
    """Daily rest records below the minimum, each judged alone, with a severity."""
    df = resolved_records(landed, "rest_feed").where(_id_ok("crewMemberId"))
    double, exact = _num("restHours")
    minimum = F.lit(min_rest).cast("decimal(38,18)")
    df = df.withColumn("_rd", double).withColumn("_rx", exact).where(F.col("_rd").isNotNull())
    deficit = minimum - F.col("_rx")
    short = F.coalesce(deficit > 0, F.col("_rd") < float(min_rest))
    df = df.where(short).withColumn("_deficit", deficit)
    actual, over_a = round_to(F.col("_rx"), F.col("_rd"), 5, 2)
    deficit_r = F.round(F.col("_deficit"), 2).try_cast("decimal(5,2)")
    df = (df.withColumn("_actual", actual).withColumn("_def_r", deficit_r)
            .withColumn("_overflow", over_a | F.col("_def_r").isNull()))
    return _finish(df, [
        _text("crewMemberId").alias("crew_member_id"),
        _date("date").alias("period_date"),
        F.col("_actual").alias("rest_hours_actual"),
        F.lit(min_rest).cast("decimal(5,2)").alias("rest_hours_required"),
        F.col("_def_r").alias("deficit_hours"),
        rules.rest_severity(F.col("_deficit")).alias("severity"),
    ], keep_overflow)


def normalize_voyages(landed: DataFrame, as_of=None, keep_overflow: bool = False) -> DataFrame:
    df = resolved_records(landed, "voyage_feed").where(_id_ok("voyageId"))
    df = (df.withColumn("_dep", _ts("departureDate"))
            .withColumn("_arr", _ts("arrivalDate")))
    micros = (F.unix_micros(F.col("_arr")) - F.unix_micros(F.col("_dep"))).cast("decimal(38,6)")
    days = F.round(micros / F.lit(86400000000).cast("decimal(38,6)"), 1)
    df = df.withColumn("_days", days.try_cast("decimal(6,1)"))
    df = df.withColumn("_overflow", F.col("_days").isNull() & F.col("_dep").isNotNull() & F.col("_arr").isNotNull())
    return _finish(df, [
        _text("voyageId").alias("voyage_id"),
        F.col("_vessel_id").alias("vessel_id"),
        _text("departurePort").alias("departure_port"),
        _text("arrivalPort").alias("arrival_port"),
        F.col("_dep").alias("departure_date"),
        F.col("_arr").alias("arrival_date"),
        F.col("_days").alias("duration_days"),
        F.coalesce(_text("type"), F.lit("sea")).alias("voyage_type"),
    ], keep_overflow)


def _truncated_int(double: Column) -> Column:
    t = F.when(double >= 0, F.floor(double)).otherwise(F.ceil(double))
    return F.when((t >= -2147483648) & (t <= 2147483647), t.cast("int"))


def normalize_parts(landed: DataFrame, as_of=None, keep_overflow: bool = False,
                    default_min: int = params.DEFAULT_MIN_STOCK) -> DataFrame:
    df = resolved_records(landed, "stock_feed").where(_id_ok("partId"))
    qd, _ = _num("quantity")
    md, _ = _num("minimumQuantity")
    df = df.withColumn("_q", _truncated_int(qd)).withColumn("_m", _truncated_int(md))
    bad = ((_f("quantity").isNotNull() & F.col("_q").isNull())
           | (_f("minimumQuantity").isNotNull() & F.col("_m").isNull()))
    df = (df.withColumn("_qty", F.when(bad, F.lit(None).cast("int")).otherwise(F.col("_q")))
            .withColumn("_min", F.when(bad, F.lit(default_min))
                        .otherwise(F.coalesce(F.col("_m"), F.lit(default_min))).cast("int"))
            .withColumn("_overflow", F.lit(False)))
    return _finish(df, [
        _text("partId").alias("part_id"),
        F.col("_vessel_id").alias("vessel_id"),
        _text("name").alias("part_name"),
        _text("partNumber").alias("part_number"),
        F.col("_qty").alias("quantity"),
        F.col("_min").alias("min_quantity"),
        rules.below_minimum(F.col("_qty"), F.col("_min")).alias("below_minimum"),
        F.coalesce(_text("unit"), F.lit("pcs")).alias("unit"),
    ], keep_overflow)


def normalize_qhse(landed: DataFrame, as_of=None, keep_overflow: bool = False) -> DataFrame:
    df = resolved_records(landed, "qhse_feed").where(_id_ok("reportId"))
    df = (df.withColumn("_due", _date("dueDate"))
            .withColumn("_closed", _ts("closedDate"))
            .withColumn("_overflow", F.lit(False)))
    today = F.to_date(_as_of(as_of))
    return _finish(df, [
        _text("reportId").alias("report_id"),
        F.col("_vessel_id").alias("vessel_id"),
        _text("type").alias("report_type"),
        _text("title").alias("title"),
        F.col("_due").alias("due_date"),
        F.col("_closed").alias("closed_at"),
        rules.qhse_status(F.col("_closed"), F.col("_due"), today).alias("status"),
        F.coalesce(_text("priority"), F.lit("normal")).alias("priority"),
    ], keep_overflow)
