"""Connected components and canonical city names against plain-Python versions."""

import pyarrow.parquet as pq

from sales_mart.functions.text import city_key_of
from sales_mart.operators import graph
from sales_mart.plans import geography, sales


def test_components_of_a_chain_and_islands(spark):
    nodes = spark.createDataFrame([(str(i),) for i in range(10)], "id string")
    edges = spark.createDataFrame([("1", "2"), ("2", "3"), ("3", "4"), ("7", "8")], "src string, dst string")
    got = {r.id: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert got == {"0": "0", "1": "1", "2": "1", "3": "1", "4": "1", "5": "5", "6": "6",
                   "7": "7", "8": "7", "9": "9"}


def test_copurchase_components_match_union_find(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/order_items.parquet", columns=["order_id", "product_id"]).to_pylist()
    parent, orders = {}, {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r["product_id"] is None or r["order_id"] is None:
            continue
        parent.setdefault(r["product_id"], r["product_id"])
        orders.setdefault(r["order_id"], []).append(r["product_id"])
    for ps in orders.values():
        for p in ps[1:]:
            a, b = find(ps[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    want = {p: (min(m), len(m)) for m in members.values() for p in m}
    got = {r.product_id: (r.component_id, r.component_size)
           for r in sales.copurchase_components(spark, odd_dir).collect()}
    assert got == want


def test_city_key_rules():
    assert city_key_of("  São   Paulo ") == "sao paulo"
    assert city_key_of("SAO PAULO") == "sao paulo"
    assert city_key_of("são paulo") == "sao paulo"
    assert city_key_of(None) is None


def test_city_name_canonical_matches_python(spark, odd_dir):
    rows = []
    for table, z, c in (("shop_customers", "customer_zip_code_prefix", "customer_city"),
                        ("shop_sellers", "seller_zip_code_prefix", "seller_city"),
                        ("geolocation", "geolocation_zip_code_prefix", "geolocation_city")):
        t = pq.read_table(f"{odd_dir}/{table}.parquet", columns=[z, c]).to_pylist()
        rows += [(r[z], r[c]) for r in t if r[z] is not None and r[c] is not None]
    by_zip = {}
    for z, c in rows:
        by_zip.setdefault(z, []).append(c)
    want = {}
    for z, cities in by_zip.items():
        counts = {}
        for c in cities:
            k = city_key_of(c)
            counts[k] = counts.get(k, 0) + 1
        best = min(counts, key=lambda k: (-counts[k], k))
        want[z] = (best, len(set(cities)), counts[best], len(cities))
    got = {r.zip_code_prefix: (r.city_key, r.spellings, r.key_rows, r.all_rows)
           for r in geography.city_name_canonical(spark, odd_dir).collect()}
    assert got == want
