"""Statement types, table schemas and the labels used on pages and in files."""

from __future__ import annotations

from pyspark.sql import types as T

# The four statement types: income, cash flow, balance sheet, key indicators.
STATEMENTS = ("lrb", "xjllb", "zcfzb", "zyzb")
INCOME = "lrb"
INDICATORS = "zyzb"
# Types whose table carries a title row above the period row.
TITLED = ("lrb", "xjllb")

# Page labels: period row labels, the fiscal year-end row label, the currency
# marker, the "total" marker that closes a section, and the fund-page markers.
PERIOD_LABELS = {"lrb": "报表截止日", "xjllb": "报表截止日", "zcfzb": "截止日期", "zyzb": "截止日期"}
FY_END_LABEL = "年结日"
CURRENCY_MARKER = "币种："
TOTAL_MARKER = "总额"
FUND_MARKERS = ("基金概况", "基金代码")

# Failure reasons written to the failure log.
EXCEEDED = "Exceeded maximum retry attempts"
FUND_PAGE = "Fund page"
NOT_FOUND = "Page not found"
OK = "ok"
ERROR = "error"
PENDING = "pending"

# Magnitude units and their multipliers.
UNIT_SCALE = {"万亿": 1e12, "亿": 1e8, "万": 1e4}

# Column headers of the fact CSV files, per statement type, in file order.
CSV_HEADERS = {
    "lrb": ["报表截止日", "年结日", "数值", "指标组", "指标名称", "股票代码", "币种"],
    "xjllb": ["报表截止日", "年结日", "数值", "指标组", "指标名称", "股票代码", "币种"],
    "zcfzb": ["截止日期", "年结日", "数值", "指标组", "指标名称", "股票代码", "币种"],
    "zyzb": ["截止日期", "数值", "指标组", "指标名称", "股票代码", "币种"],
}
# Engine names of the CSV headers.
CSV_COLUMNS = {
    "报表截止日": "period_raw",
    "截止日期": "period_raw",
    "年结日": "fy_end_raw",
    "数值": "value_raw",
    "指标组": "metric_group",
    "指标名称": "metric_name",
    "股票代码": "code",
    "币种": "currency",
}
# Headers of the published report CSV, in order.
REPORT_HEADERS = [
    ("code", "股票代码"), ("name", "股份簡稱"), ("period_end", "报表截止日"),
    ("fy_end_month", "年结月"), ("is_annual", "是否年报"), ("is_latest", "是否最新报表"),
    ("metric_group", "指标组"), ("metric_name", "指标名称"), ("currency", "币种"),
    ("value_raw", "数值"), ("value", "value"), ("order_index", "order_index"),
]
CALENDAR_HEADERS = [("code", "股票代码"), ("latest_period_end", "最新报表截止日"), ("fy_end_month", "年结月")]
LIST_HEADERS = [("code", "股份代號"), ("name", "股份簡稱")]

# The fact rows as the store holds them: one row per line of a fact file.
STATEMENT_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("period_raw", T.StringType()),
    T.StructField("fy_end_raw", T.StringType()),
    T.StructField("value_raw", T.StringType()),
    T.StructField("metric_group", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("currency", T.StringType()),
])
# Columns of a fact row that describe the fact itself (everything but its position).
FACT_DATA_COLUMNS = [
    "landed_at", "period_raw", "fy_end_raw", "value_raw",
    "metric_group", "metric_name", "code", "currency",
]

CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("attempt_id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("attempt_no", T.IntegerType()),
    T.StructField("proxy", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("error", T.StringType()),
])

FAILURE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

LISTINGS = T.StructType([
    T.StructField("list_pos", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

PROXY_PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("pass_no", T.IntegerType()),
    T.StructField("proxy", T.StringType()),
    T.StructField("probed_at", T.TimestampNTZType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("latency_s", T.DoubleType()),
    T.StructField("error", T.StringType()),
])

# Rows of cell texts of one extracted statement table.
GRID = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("statement", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("header_rows", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

# Long raw facts read from pages.
PAGE_FACTS = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("period_raw", T.StringType()),
    T.StructField("fy_end_raw", T.StringType()),
    T.StructField("metric_group", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("value_raw", T.StringType()),
    T.StructField("currency", T.StringType()),
])
