"""Row-level column expressions. All use Spark built-ins, avoiding Python UDF overhead."""
