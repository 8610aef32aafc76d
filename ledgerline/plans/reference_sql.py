"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the input tables registered as views
under their own names.  The test suite runs them in DuckDB and compares the
rows with the Spark jobs; they are a specification, not an execution path.
"""

from __future__ import annotations

NET = "od.unitprice * od.qty * (1 - od.discount)"

SALES_LINES_SQL = f"""
SELECT o.orderid, o.custid, c.companyname, c.country, o.empid, o.orderdate,
       od.productid, od.unitprice, od.qty, od.discount,
       CAST({NET} AS DECIMAL(38,7)) AS net
FROM order_details od
JOIN sales_orders o ON od.orderid = o.orderid
JOIN customers c ON o.custid = c.custid
"""

ORDER_LINE_NET_AMOUNTS_SQL = f"""
SELECT od.orderid, od.productid, CAST({NET} AS DECIMAL(38,7)) AS net FROM order_details od
"""

KNOWN_PRODUCT_LINES_SQL = """
SELECT * FROM order_details od WHERE od.productid IN (SELECT productid FROM products)
"""

UNKNOWN_PRODUCT_LINES_SQL = """
SELECT * FROM order_details od WHERE od.productid NOT IN (SELECT productid FROM products WHERE productid IS NOT NULL)
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM order_details od
WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.orderid = od.orderid)
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT orderid, custid, empid, orderdate, freight FROM sales_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_details od WHERE od.orderid = o.orderid)
"""

CUSTOMER_COUNTRY_CANONICAL_SQL = """
SELECT custid, country,
       CASE WHEN country = 'UK' THEN 'United Kingdom' WHEN country = 'USA' THEN 'United States' ELSE country END
         AS canonical_country
FROM customers
"""

EMPLOYEE_DISPLAY_NAMES_SQL = """
SELECT empid, lastname || ', ' || firstname AS employee_name FROM employees
"""

SHARED_CUSTOMER_NAMES_SQL = """
SELECT companyname, count(*) AS customer_count, list_sort(list(custid)) AS custids
FROM customers WHERE companyname IS NOT NULL
GROUP BY companyname HAVING count(*) >= 2
"""

SHARED_EMPLOYEE_NAMES_SQL = """
SELECT lastname || ', ' || firstname AS employee_name, count(*) AS employee_count,
       list_sort(list(empid)) AS empids
FROM employees WHERE lastname IS NOT NULL AND firstname IS NOT NULL
GROUP BY lastname || ', ' || firstname HAVING count(*) >= 2
"""

REPEATED_ORDER_LINES_SQL = """
SELECT orderid, productid, unitprice, qty, discount, loaded_at, count(*) AS copies
FROM order_details
GROUP BY orderid, productid, unitprice, qty, discount, loaded_at
HAVING count(*) >= 2
"""

DROPPED_ROWS_AUDIT_SQL = """
SELECT 'order_no_lines' AS reason,
       (SELECT count(*) FROM sales_orders o
        WHERE NOT EXISTS (SELECT 1 FROM order_details od WHERE od.orderid = o.orderid)) AS rows
UNION ALL
SELECT 'order_unknown_customer',
       (SELECT count(*) FROM sales_orders o
        WHERE o.custid IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.custid = o.custid))
UNION ALL
SELECT 'order_unknown_employee',
       (SELECT count(*) FROM sales_orders o
        WHERE o.empid IS NULL OR NOT EXISTS (SELECT 1 FROM employees e WHERE e.empid = o.empid))
UNION ALL
SELECT 'order_unknown_shipper',
       (SELECT count(*) FROM sales_orders o
        WHERE o.shipperid IS NULL OR NOT EXISTS (SELECT 1 FROM shippers s WHERE s.shipperid = o.shipperid))
UNION ALL
SELECT 'line_unknown_order',
       (SELECT count(*) FROM order_details od
        WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.orderid = od.orderid))
UNION ALL
SELECT 'line_unknown_product',
       (SELECT count(*) FROM order_details od
        WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.productid = od.productid))
"""

LATE_LOADED_LINES_SQL = f"""
SELECT CAST(year(o.orderdate) AS INTEGER) AS year,
       count(*) FILTER (WHERE year(od.loaded_at) > year(o.orderdate)) AS late_lines,
       CAST(coalesce(SUM({NET}) FILTER (WHERE year(od.loaded_at) > year(o.orderdate)), 0) AS DOUBLE) AS late_sales
FROM order_details od
JOIN sales_orders o ON od.orderid = o.orderid
JOIN customers c ON o.custid = c.custid
GROUP BY year(o.orderdate)
"""

_SPACE = r"[\s\x{000B}\pZ\x{0085}\x{FEFF}]"

READ_FLAG_LOOKUP_SQL = f"""
WITH doc AS (SELECT body FROM flag_documents WHERE doc_name = 'country_flags.json'),
entries AS (
  SELECT r.i AS pos, json_extract(doc.body, '$[' || r.i || ']') AS e
  FROM doc, range(CAST(json_array_length(doc.body) AS BIGINT)) AS r(i)
),
named AS (
  SELECT pos,
         regexp_replace(json_extract_string(e, '$.name'), '^{_SPACE}+|{_SPACE}+$', '', 'g') AS name,
         json_extract_string(e, '$.image') AS image
  FROM entries WHERE json_type(e, '$.name') = 'VARCHAR'
)
SELECT name, image FROM named
QUALIFY row_number() OVER (PARTITION BY name ORDER BY pos DESC) = 1
"""

LOAD_TABLES_FILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("customers", "employees", "shippers", "products", "sales_orders", "order_details")
)

EMPLOYEE_SALES_BY_YEAR_SQL = f"""
SELECT e.empid, e.lastname || ', ' || e.firstname AS employee_name, CAST(year(o.orderdate) AS INTEGER) AS year,
       count(DISTINCT o.orderid) AS orders, CAST(SUM({NET}) AS DOUBLE) AS sales
FROM order_details od
JOIN sales_orders o ON od.orderid = o.orderid
JOIN customers c ON o.custid = c.custid
JOIN employees e ON o.empid = e.empid
GROUP BY e.empid, e.lastname, e.firstname, year(o.orderdate)
"""

PRODUCT_SALES_BY_YEAR_SQL = f"""
SELECT od.productid, CAST(year(o.orderdate) AS INTEGER) AS year, count(*) AS lines,
       CAST(SUM(od.qty) AS BIGINT) AS units, CAST(SUM({NET}) AS DOUBLE) AS sales
FROM order_details od
JOIN sales_orders o ON od.orderid = o.orderid
JOIN customers c ON o.custid = c.custid
GROUP BY od.productid, year(o.orderdate)
"""

SHIPPER_FREIGHT_BY_YEAR_SQL = """
SELECT o.shipperid, s.companyname AS shipper_name, CAST(year(o.orderdate) AS INTEGER) AS year,
       count(*) AS orders, CAST(SUM(o.freight) AS DOUBLE) AS freight
FROM sales_orders o
JOIN shippers s ON o.shipperid = s.shipperid
GROUP BY o.shipperid, s.companyname, year(o.orderdate)
"""

RESTATED_CUSTOMER_SALES_SQL = f"""
WITH sold AS (
  SELECT c.companyname AS customer_name, year(o.orderdate) AS year, {NET} AS net,
         greatest(od.loaded_at, o.loaded_at) < make_date(CAST(year(o.orderdate) + 1 AS INT), 1, 1) AS in_time
  FROM order_details od JOIN sales_orders o USING (orderid) JOIN customers c USING (custid)
), summed AS (
  SELECT customer_name, year, coalesce(sum(net) FILTER (in_time), 0) AS closing, coalesce(sum(net), 0) AS current
  FROM sold GROUP BY ALL
)
SELECT customer_name, year, CAST(closing AS DOUBLE), CAST(current AS DOUBLE), CAST(current - closing AS DOUBLE)
FROM summed WHERE current <> closing
"""

DISCOUNT_AUDIT_SQL = f"""
SELECT od.productid, year(o.orderdate), count(*) FILTER (discount IS NULL), count(discount),
       CAST(sum({NET}) AS DOUBLE), CAST(sum(od.unitprice * od.qty) AS DOUBLE)
FROM order_details od JOIN sales_orders o USING (orderid) JOIN customers c USING (custid)
WHERE discount IS NULL OR discount NOT BETWEEN 0 AND 0.25
GROUP BY ALL
"""

CUSTOMER_RETENTION_SQL = f"""
WITH sold AS (
  SELECT custid, year(o.orderdate) AS year, {NET} AS net
  FROM order_details od JOIN sales_orders o USING (orderid) JOIN customers c USING (custid)
), firsts AS (SELECT custid, min(year) AS first_year FROM sold GROUP BY custid),
sizes AS (SELECT first_year, count(*) AS customers FROM firsts GROUP BY first_year)
SELECT first_year, year, any_value(customers), count(DISTINCT custid), count(DISTINCT custid) / any_value(customers),
       CAST(sum(net) AS DOUBLE)
FROM sold JOIN firsts USING (custid) JOIN sizes USING (first_year)
GROUP BY first_year, year
"""

LAPSED_CUSTOMERS_SQL = f"""
WITH days AS (SELECT DISTINCT custid, orderdate FROM sales_orders),
gaps AS (SELECT *, orderdate - lag(orderdate) OVER (PARTITION BY custid ORDER BY orderdate) AS gap FROM days),
habits AS (
  SELECT custid, max(orderdate) AS last_order, max(gap) AS longest_gap,
         (SELECT max(orderdate) FROM sales_orders) - max(orderdate) AS days_silent
  FROM gaps GROUP BY custid
), sales AS (
  SELECT o.custid, sum({NET}) AS net FROM order_details od JOIN sales_orders o USING (orderid) GROUP BY o.custid
)
SELECT custid, companyname, last_order, days_silent, longest_gap, CAST(coalesce(net, 0) AS DOUBLE)
FROM habits JOIN customers USING (custid) LEFT JOIN sales USING (custid)
WHERE days_silent > longest_gap
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT orderid, productid, productname FROM order_details JOIN products USING (productid)),
single AS (SELECT productid, count(*) AS orders FROM held GROUP BY productid)
SELECT a.productid, b.productid, a.productname, b.productname, count(*), any_value(x.orders), any_value(y.orders),
       count(*) * (SELECT count(DISTINCT orderid) FROM held) / (any_value(x.orders) * any_value(y.orders))
FROM held a JOIN held b ON a.orderid = b.orderid AND a.productid < b.productid
JOIN single x ON x.productid = a.productid JOIN single y ON y.productid = b.productid
GROUP BY a.productid, b.productid, a.productname, b.productname
"""

SALES_WITH_SUBTOTALS_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}), sold AS (SELECT *, CAST(year(orderdate) AS INTEGER) AS year FROM lines)
SELECT concat_ws(',', CASE grouping(country) WHEN 0 THEN 'country' END, CASE grouping(empid) WHEN 0 THEN 'empid' END,
                 CASE grouping(year) WHEN 0 THEN 'year' END),
       country, empid, year, count(DISTINCT orderid), count(DISTINCT custid), CAST(sum(net) AS DOUBLE)
FROM sold GROUP BY CUBE (country, empid, year)
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}), buyers AS (
  SELECT custid, companyname, max(orderdate) AS last_order, count(DISTINCT orderid) AS orders, coalesce(sum(net), 0) AS net
  FROM lines GROUP BY custid, companyname
)
SELECT custid, companyname, last_order, orders, CAST(net AS DOUBLE),
       1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER ()
FROM buyers
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}),
sold AS (SELECT productid, sum(net) AS net FROM lines WHERE year(orderdate) = 2023 GROUP BY productid),
listed AS (SELECT p.*, coalesce(net, 0) AS net, greatest(coalesce(net, 0), 0) AS gain FROM products p LEFT JOIN sold USING (productid)),
placed AS (
  SELECT a.*, (SELECT sum(gain) FROM listed) AS total, (SELECT coalesce(sum(b.gain), 0) FROM listed b WHERE b.net > a.net) AS above
  FROM listed a
)
SELECT productid, productname, discontinued, CAST(net AS DOUBLE),
       CASE WHEN gain > 0 THEN CAST(gain AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0 END,
       CASE WHEN above > 0 THEN CAST(above AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0 END,
       CASE WHEN gain = 0 THEN 'C' WHEN above < 0.8 * total THEN 'A' WHEN above < 0.95 * total THEN 'B' ELSE 'C' END
FROM placed
"""

OPEN_ORDERS_BY_DAY_SQL = """
WITH days AS (
  SELECT shipperid, requireddate, CAST(unnest(generate_series(orderdate, requireddate, INTERVAL 1 DAY)) AS DATE) AS day
  FROM sales_orders WHERE requireddate >= orderdate
)
SELECT d.shipperid, day, companyname, count(*), count(*) FILTER (requireddate = day)
FROM days d LEFT JOIN shippers s ON d.shipperid = s.shipperid
GROUP BY d.shipperid, day, companyname
"""

LAST_PRICE_PAID_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}), paid AS (SELECT *, unitprice * (1 - discount) AS price FROM lines),
earlier AS (
  SELECT a.custid, a.productid, a.orderdate,
         first(struct_pack(day := b.orderdate, price := b.price) ORDER BY b.orderdate DESC, b.orderid DESC, b.price) AS previous
  FROM (SELECT DISTINCT custid, productid, orderdate FROM paid) a
  JOIN paid b ON a.custid = b.custid AND a.productid = b.productid AND b.orderdate < a.orderdate AND b.price IS NOT NULL
  GROUP BY ALL
)
SELECT orderid, custid, productid, orderdate, CAST(price AS DOUBLE), previous.day, CAST(previous.price AS DOUBLE),
       CAST(price - previous.price AS DOUBLE)
FROM paid LEFT JOIN earlier USING (custid, productid, orderdate)
"""

_SPACE = r"[\s\v\x{1C}-\x{1F}\x{85}\x{FEFF}\p{Z}]+"

CUSTOMER_MASTER_SQL = f"""
WITH lines AS ({SALES_LINES_SQL}), stripped AS (
  SELECT custid, contactname, regexp_replace(companyname, '^{_SPACE}|{_SPACE}$', '', 'g') AS name,
         regexp_replace(country, '^{_SPACE}|{_SPACE}$', '', 'g') AS place
  FROM customers
), spelled AS (
  SELECT * REPLACE (CASE lower(place) WHEN 'uk' THEN 'United Kingdom' WHEN 'usa' THEN 'United States' ELSE place END AS place)
  FROM stripped
), ids AS (
  SELECT *, min(custid) OVER (PARTITION BY lower(name), lower(place), CASE WHEN coalesce(name, '') = '' THEN custid END) AS master_id
  FROM spelled
), ordered AS (SELECT custid, count(*) AS orders FROM sales_orders GROUP BY custid),
sold AS (SELECT custid, sum(net) AS net FROM lines GROUP BY custid)
SELECT master_id, any_value(name) FILTER (custid = master_id), arg_min(contactname, custid),
       any_value(place) FILTER (custid = master_id), count(*), coalesce(sum(orders), 0), CAST(coalesce(sum(net), 0) AS DOUBLE)
FROM ids LEFT JOIN ordered USING (custid) LEFT JOIN sold USING (custid)
GROUP BY master_id
"""

ORDER_INVOICES_SQL = f"""
WITH billed AS (
  SELECT od.orderid, count(*) = count(p.productid) AND count(*) = count(od.unitprice) AND count(*) = count(od.discount) AS complete,
         list(row(od.productid, productname, unitprice, qty, discount, CAST({NET} AS DECIMAL(38,7)))
              ORDER BY od.productid, unitprice, qty, discount) AS lines,
         sum({NET}) AS net
  FROM order_details od LEFT JOIN products p ON od.productid = p.productid GROUP BY od.orderid
)
SELECT orderid, custid, companyname, orderdate, lines, freight, CAST(net AS DOUBLE), CAST(freight + net AS DOUBLE)
FROM sales_orders JOIN billed USING (orderid) JOIN customers USING (custid)
WHERE complete AND freight IS NOT NULL
"""
