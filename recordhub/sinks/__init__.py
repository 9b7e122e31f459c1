"""Writers for the transactional table store, the serving table and external SQL databases."""
