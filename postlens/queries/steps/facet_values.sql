SELECT facet, value, place FROM report_facets WHERE facet IN ('source', 'brand')
