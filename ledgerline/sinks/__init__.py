"""Writers: the partitioned lake, JSON exports, the topic."""
