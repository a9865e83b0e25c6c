FROM ($project_events) WHERE $is_complete
