{leaf_patterns},
{by_cover},
{tree_shapley}
