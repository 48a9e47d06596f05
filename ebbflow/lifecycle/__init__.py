"""Customer lifecycle reports: state membership, revenue and transitions."""
