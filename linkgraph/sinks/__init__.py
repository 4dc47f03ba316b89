"""Writers: table outputs and the versioned label cache."""
from linkgraph.sinks.versions import latest_version, next_version_path, version_paths

__all__ = [
    "latest_version",
    "next_version_path",
    "version_paths",
]
