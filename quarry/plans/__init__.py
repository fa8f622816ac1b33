"""Jobs built from the operators: warehouse loads, star queries and the analysis studies."""
