{boosted_respondents},
{background},
{leaf_patterns},
{by_background},
{tree_shapley}
