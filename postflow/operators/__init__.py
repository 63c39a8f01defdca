"""DataFrame operators: record reading and cleaning, ranking, sequences, sketches,
sampling, graphs and similarity."""

from postflow.operators.aggregates import category_share, profile_popularity, top_categories
from postflow.operators.graph import connected_components, pagerank
from postflow.operators.records import (
    cast_integers,
    clean_batch,
    clean_legacy,
    clean_stream,
    clean_unified,
    decode_messages,
    drop_columns,
    flatten_struct,
    null_sentinels,
    parse_json,
    read_bodies,
    read_posts,
    split_valid,
    validate_events,
    validate_records,
)
from postflow.operators.sampling import keep_with_probability, stratified_sample
from postflow.operators.sequences import running_max_before, sessionize
from postflow.operators.similarity import cosine_top_k
from postflow.operators.sketches import distinct_estimate, frequent_items
from postflow.operators.topk import top_k_with_ties, top_per_group

__all__ = [name for name in dir() if not name.startswith("_")]
