"""DataFrame-to-DataFrame operators: layout dispatch, block cutting, reshaping and harmonising."""
