SELECT *, length(rtrim(list_ref, ' '))::INTEGER AS characters FROM feed_references
