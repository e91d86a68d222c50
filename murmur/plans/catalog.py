"""Every named job, for the command line."""

from __future__ import annotations

from murmur.plans import approx, feed, graphs, models, posts, sentiment, snapshots, streams, ticks, trends

_MODULES = (streams, ticks, trends, sentiment, posts, feed, snapshots, graphs, approx, models)
_HELPERS = {
    "current_posts",
    "english_posts",
    "classify_lines",
    "count_topic_polarity",
    "english_topic_lines",
    "merge_posts",
    "compare_posts",
    "lost_posts",
    "merged_statuses",
    "rebuilt_tag_totals",
    "rebuilt_topic_totals",
    "fit_topic_classifier",
    "hourly_watch_counts",
}


def jobs() -> dict:
    """Job name -> function of (spark, base_dir), for every public job."""
    out = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _HELPERS or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            takes_two = code is not None and code.co_varnames[:2] == ("spark", "base_dir")
            extra_required = code is not None and code.co_argcount - len(fn.__defaults__ or ()) > 2
            if takes_two and not extra_required:
                out[name] = fn
    return out
