"""depotlens: warehouse and parcel-logistics analytics on Apache Spark.

Jobs are plain DataFrame transformations: ABC slotting, stock and pallet
planning, inventory anomaly detection, SKU and shipper clustering, cost-to-serve
models with margin-based quotes, and time-versus-cost dispatch planning.
"""

__version__ = "0.1.0"
