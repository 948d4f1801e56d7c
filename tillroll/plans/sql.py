"""Building blocks of the DuckDB statements that state what the jobs return.

The statements run over views named after the input tables. They restate each job's rules in
plain SQL so tests can check the Spark plans against an independent engine.
"""

# Clean lines with the parsed wall-clock time, line revenue and the original date text.
CLEAN_LINES_CTE = r"""clean AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate AS DateText,
         CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS InvoiceTime,
         UnitPrice, CustomerID, Country, Quantity * UnitPrice AS Revenue
  FROM invoice_lines
  WHERE InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
    AND Quantity > 0 AND CustomerID IS NOT NULL
)"""


def money(expr: str) -> str:
    """Order-independent money sum, as in the Spark jobs."""
    return f"CAST(sum(TRY_CAST({expr} AS DECIMAL(28,8))) AS DOUBLE)"

# All raw lines with the parsed wall-clock time and the raw line value.
RAW_LINES_CTE = r"""lines AS (
  SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                 THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS InvoiceTime,
         Quantity * UnitPrice AS Revenue
  FROM invoice_lines
)"""

YEAR_MONTH = "CAST(year(InvoiceTime) AS INT) AS Year, CAST(month(InvoiceTime) AS INT) AS Month"
