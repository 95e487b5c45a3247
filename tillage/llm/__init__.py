"""Jobs that turn a crawl into training data: archives, quality rules,
near-duplicate and repeated-passage removal, benchmark decontamination,
licences, token counts, chat records, sharding and sequence packing.

Operators take DataFrames and column names and return DataFrames.  Beside
each operator stands the job that binds it to the tables of a folder.
Nothing else in the library depends on this subpackage."""
