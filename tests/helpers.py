import math

import duckdb
import pandas as pd


def rows(df_pd, ndigits=6):
    def norm(v):
        if v is None or v is pd.NA or v is pd.NaT:
            return None
        if isinstance(v, float):
            if math.isnan(v):
                return None
            return int(v) if v.is_integer() else round(v, ndigits)
        if hasattr(v, "tolist") and not isinstance(v, str):
            v = v.tolist()
            return tuple(v) if isinstance(v, list) else v
        return v
    return sorted((tuple(str(norm(x)) for x in r) for r in df_pd.itertuples(index=False)))


def duck(sf_dir, sql, tables=("casts", "reactions", "cast_vectors", "topic_replies", "embeddings", "documents",
                         "cluster_runs", "label_runs")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()
