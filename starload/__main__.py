from starload.cli import main

raise SystemExit(main())
