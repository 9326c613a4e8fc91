"""Graph models that infer structure from listening sessions, as the catalog has no genre labels."""

from pyspark.sql import DataFrame

from playlytics.graph.communities import modularity_communities
from playlytics.graph.pagerank import pagerank
from playlytics.operators.pairs import both_ways, cooccurrences
from playlytics.operators.sessions import session_artists, song_graph


def song_pagerank(
    staged_listens: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each song's PageRank on the graph of song transitions within sessions."""
    songs, transitions = song_graph(staged_listens)
    scores = pagerank(songs.select("node"), transitions, iterations, damping)
    return songs.join(scores, "node").drop("node")


def artist_communities(staged_listens: DataFrame, min_shared: int = 2) -> DataFrame:
    """Detect genre-like artist communities from session co-occurrence.

    Two artists have an edge if they share at least ``min_shared`` sessions. ``strength`` is an
    artist's weighted degree: shared sessions summed over its edges. Isolated artists are excluded.
    """
    pairs = cooccurrences(session_artists(staged_listens), min_shared)
    edges = both_ways(pairs, "source", "target").withColumnRenamed("shared", "weight")
    return modularity_communities(edges).withColumnRenamed("node", "artist")
