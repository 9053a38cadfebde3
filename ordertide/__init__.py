"""Order analytics on Spark: detect and explain order trends by industry.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame
transformations, ``sources`` handles I/O, ``jobs`` and ``streaming`` combine them into restartable
pipelines, and ``plans`` runs each of those by name against a directory of tables.
"""

__version__ = "0.1.0"
