"""Customer segmentation using k-means on each customer's product line mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmirror.operators.ranking import with_position
from shopmirror.operators.skew import null_safe_join
from shopmirror.plans import sales
from shopmirror.shop import SALES_TABLES, SHIPPED, Shop
from shopmirror.sources.tables import Source
from shopmirror.storage.workspace import materialize


def segment_customers(
    spark: SparkSession,
    source: Source,
    *,
    segments: int = 8,
    status: str = SHIPPED,
    seed: int = 7
) -> DataFrame:
    """Assign a ``segment`` to each customer with purchases by clustering on product line mix."""
    features = materialize(
        _build_customer_features(Shop(spark, source, SALES_TABLES), status)
    )
    if features.isEmpty():
        return features.select(
            "customer_number", "line_count", F.lit(0).alias("segment")
        )
    k_means = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
    )
    return (
        k_means.fit(features)
        .transform(features)
        .select("customer_number", "line_count", "segment")
    )


def _build_customer_features(shop: Shop, status: str) -> DataFrame:
    """Compute each known customer's ``line_count``, with its product line shares as ``features``.

    Vectors are sparse and store only purchased product lines, so they scale to any number of lines.
    """
    product_line_positions = with_position(
        shop.product_lines.select("product_line"), [F.col("product_line")]
    )
    products = null_safe_join(
        shop.products, product_line_positions, ["product_line"], "inner"
    )
    indexed_products = products.withColumn("product_line", F.col("position") - 1)
    purchase_counts = F.sort_array(F.collect_list(F.struct("product_line", "count")))
    shares = F.transform("bought.count", lambda count: count / F.col("line_count"))
    feature_vector = _sparse_vector(
        shop.product_lines.count(), F.col("bought.product_line"), shares
    )
    return (
        sales.join_sales_lines(
            sales.filter_orders(shop.orders, status), shop.order_lines, indexed_products
        )
        .groupBy("customer_number", "product_line")
        .count()
        .groupBy("customer_number")
        .agg(F.sum("count").alias("line_count"), purchase_counts.alias("bought"))
        .join(shop.customers.select("customer_number"), "customer_number")
        .select("customer_number", "line_count", feature_vector.alias("features"))
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON to avoid a Python UDF, as Spark SQL has no built-in for it."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct([value.alias(name) for name, value in fields.items()])
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
